"""marquee: batch and streaming analytics over a film and TV catalogue, on Spark.

The catalogue arrives as seven all-text tables (titles, people, localised titles,
credits, crew, episodes, ratings) in which the two characters ``\\N`` mark a
missing value, plus a typed change feed of ratings. The subpackages are:

``sources``    reading and typing the catalogue (Parquet or gzipped TSV), writing results
``functions``  column expressions: lenient number parsing, decade labels, list splitting
``operators``  reusable relational building blocks: top-n, top-k per group, graphs, similar sets
``plans``      the analyses themselves, each a function from DataFrames to a DataFrame
``streaming``  Structured Streaming jobs over the rating feed
"""

__version__ = "0.1.0"
