"""Reports on the trend table and the corpus, implemented as DataFrame transformations.

Each report first reduces its input to counts using map-side aggregation. Window functions then run on those
aggregates, whose size depends on the number of instruments, countries and years rather than recordings.
"""
