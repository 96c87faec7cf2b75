"""Preparation of text corpora for language-model training: extraction, filtering,
deduplication, decontamination, chat formatting and packing, each as a Spark job."""
