"""Jobs that turn a raw text corpus into training data: filtering, deduplication,
decontamination, tokenisation, packing, sharding and web archives."""
