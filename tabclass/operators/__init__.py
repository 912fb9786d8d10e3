"""Reusable operators on DataFrames: profiling, validation, encoding, splits,
ordered running sums, metrics, and the model fits (logistic, discriminant,
kernel SVM, descent, trees)."""
