"""Movie rating analytics on Spark: ingest raw catalogue, rating and tag files, compute
popularity and score statistics, rank the best movies per genre, enrich the catalogue with
user tags, and publish results by table replacement, append or keyed upsert."""

__version__ = "0.1.0"
