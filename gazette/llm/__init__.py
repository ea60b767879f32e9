"""Preparation of text corpora for language-model training, built with Spark.

Each module holds one operator on a table of texts, pages or conversations;
``queries`` applies them to the tables of a folder.
"""
