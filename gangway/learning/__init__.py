"""Tree classifiers on MLlib: training, voting, cross-validation and hyperparameter search.

Labelled tables have a 0/1 column named ``label``. In a training set, the row key is ``key``.
"""

KEY = "key"
LABEL = "label"
SEED = 42
