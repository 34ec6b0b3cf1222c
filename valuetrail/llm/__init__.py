"""Operators for preparing large text corpora: filtering, extraction,
deduplication, scanning, mixing and packing of documents."""
