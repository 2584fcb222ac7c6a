"""Preparation of text corpora for language-model training: fingerprints, duplicate removal, token counts,
quality and toxicity scores, chat formatting, web archives, piece encoding and benchmark decontamination."""
