"""kindred: segment, classify and compare entities described by numeric features.

Every job is a Spark DataFrame plan. Sub-packages:

- ``sources``   declared table schemas, HTML table extraction, CSV and model I/O
- ``functions`` column expressions: names, slugs, tags, paths, percentages
- ``operators`` reusable DataFrame operators: catalogue cleaning, scaling,
                 segment assignment, exact neighbour search, k-means, silhouette,
                 classification, reports, image assets
- ``plans``     the named jobs a data team runs, each ``(spark, source_dir)``
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

STATS = ("hp", "attack", "defense", "sp_atk", "sp_def", "speed")


def _ship_by_value() -> None:
    """Send this package's Python kernels to executors inside each task.

    The few Python kernels (neighbour blocks, k-means partial sums, HTML
    parsing) are pickled by value, so executors need no installed copy of the
    package; a cluster can still ship it with ``--py-files`` as usual.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
