"""Preparing text corpora for language-model training.

Every module holds one operator over DataFrames of documents or web pages;
``strata.llm.jobs`` applies them to the tables of a folder.
"""
