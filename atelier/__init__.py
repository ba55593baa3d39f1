"""atelier: PySpark jobs that curate a labelled art catalogue into training data and analyse models.

The package is organised by what the code works on:

- ``functions``: Column expressions (text cleaning, seeded hashing, array maths).
- ``sources``: reading tables and publishing versioned layers and documents.
- ``operators``: DataFrame-in, DataFrame-out building blocks (quality, cleaning,
  labels, sampling, metrics, losses, images, retrieval, runs).
- ``plans``: end-to-end jobs over the raw tables; each takes ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over arriving files.
"""

__version__ = "0.1.0"
