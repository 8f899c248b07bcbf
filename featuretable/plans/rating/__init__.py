"""Models that predict the overall star rating from Gold, used to evaluate the predictive value of the features."""
