"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or web pages, and
the job that applies it to a folder of tables. Work is grouped, joined and
shuffled by Spark; the Python inside tasks handles one bounded slice of rows.
"""
