"""Operators that turn a crawl of documents and conversations into training
data: language, quality, secrets, personal data, duplicates, source mixing,
packing and chat formatting."""
