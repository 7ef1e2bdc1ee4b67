"""Models trained on the corpus to impute missing values, cluster instruments and forecast their usage."""
