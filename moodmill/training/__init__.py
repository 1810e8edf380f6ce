"""Distributed training of class-weighted, L2-regularized softmax regression models.

Rows are packed into cached blocks once (`blocks`). Each pass over them computes the loss and
gradient for any number of models, which a solver (`descent` or `lbfgs`) uses to update the weights.
"""
