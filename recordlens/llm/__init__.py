"""Prepare a text corpus for training: scrub, filter, deduplicate, mix and pack it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its UDFs without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
