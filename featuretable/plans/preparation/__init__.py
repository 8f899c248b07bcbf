"""Feature preprocessing for models: imputation, encoding, scaling, fold assignment and correlation analysis."""
