"""Preparing text corpora for language-model training: filters, deduplication, mixing and
tokenised output over a table of documents."""
