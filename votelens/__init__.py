"""votelens: election returns and area demographics to evaluated binary classifiers, on Spark.

The package is organised by the kind of work each module does:

* ``sources``    typed reads of the returns feed and the census extracts, and versioned stage tables
* ``functions``  ``Column`` expressions (argmax over columns, safe ratios, padding, bins, ...)
* ``operators``  DataFrame operators: cleaning, aggregation, joins, sampling, statistics,
                 fitted transforms and classifier evaluation
* ``models``     distributed model fitting: logistic regression with BIC search, pruned trees,
                 forests, a small neural network
* ``plans``      the election recipe and one job per report, each taking ``(spark, data_dir)``
* ``streaming``  the continuously maintained district shares
"""

__version__ = "0.1.0"
