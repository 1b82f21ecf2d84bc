"""Spark jobs for analysing and predicting movie ratings at scale.

Readers for rating logs, movie catalogues and delivered archives; validation,
de-duplication and upserts; exact stratified hold-out splits; profiles; and additive
bias models (movie, user, genres, week, release year) with shrinkage, tuned over a
lambda grid and scored by RMSE.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
