"""Machine learning models. Feature engineering uses DataFrames and training uses MLlib, so both are distributed."""
