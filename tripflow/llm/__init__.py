"""Preparing text corpora for language-model training: filtering, deduplication, tokenisation
and packing, each as a Spark job over whole tables of documents."""
