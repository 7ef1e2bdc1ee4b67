"""Entry point for ``python -m timbreline``."""

from timbreline.cli import main

main()
