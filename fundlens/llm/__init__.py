"""Operators for preparing text corpora for language-model training: quality scoring, duplicate
detection, decontamination, content extraction, mixing, sharding and chat formatting."""
