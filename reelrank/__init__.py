"""reelrank: recommendation and ranking analytics as Spark DataFrame jobs.

The library turns a movie-rating service's tables (catalog, viewers, ratings,
the interaction topic, the request log and published embeddings) into the
datasets, candidate lists, metrics and live profiles that a two-stage
recommender needs.  Every operator takes and returns DataFrames and processes
all users at once; nothing is gathered on the Spark driver beyond bounded
scalars and small parameter tables.

Sub-packages:

- ``sources``   declared schemas and readers for the service tables
- ``functions`` column expressions shared by the operators
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs over a data folder, composed from operators
- ``streaming`` event decoding, validation and stateful profile streams
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
