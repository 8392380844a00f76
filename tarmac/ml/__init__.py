"""Delay and cancellation classifiers: training data, features, model fitting and evaluation."""
