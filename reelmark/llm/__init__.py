"""Prepare text corpora for language-model training: filter, deduplicate, scrub, format, encode and shard."""
