"""textloom: turn large text tables into model-ready data with Spark.

The library reads sharded pretraining corpora, plain-text training files and
labelled reviews; learns byte-pair-encoding vocabularies; encodes documents
into an ordered token stream ended by end-of-text markers; builds
reproducible padded training batches; trains and applies text classifiers;
and runs embedding lookup and batch inference of small sequence models.

Every step is a function from DataFrame to DataFrame (so steps compose with
``DataFrame.transform``) or a job over a folder of Parquet tables.
"""

__version__ = "0.1.0"
