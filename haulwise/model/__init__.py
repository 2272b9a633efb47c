"""Splits, class weights, forest training, scoring and evaluation on Spark ML."""
