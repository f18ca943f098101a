"""tessera: movie-rating, flight-connection, word-count, k-means and nearest-neighbour
jobs written as Spark DataFrame plans.

Layout:
    sources    readers and writers: raw-line parsers, validated ratings, TSV, keyed tables
    functions  column expressions shared by the jobs (tokens, classes, distances)
    operators  DataFrame -> DataFrame building blocks (joins, top-k, connections, k-means, KNN)
    plans      one function per job, taking (spark, tables_dir) and returning a DataFrame
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
