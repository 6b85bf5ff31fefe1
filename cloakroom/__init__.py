"""Tokenize, export and reconcile sensitive identifiers with Spark."""

import sys

from pyspark import cloudpickle

from cloakroom.rules import DETOKENIZE, TOKENIZE, Direction, Rule

__all__ = ["DETOKENIZE", "TOKENIZE", "Direction", "Rule"]

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
