"""Analysis pipelines, organised by subject area.

In each subpackage, ``jobs`` holds the entry points, which take a SparkSession and a directory of
input tables. The other modules hold the pipeline steps, mostly DataFrame transformations on the
cleaned tables. The ``.sql`` files are plain SQL reference implementations that the tests compare
against.
"""
