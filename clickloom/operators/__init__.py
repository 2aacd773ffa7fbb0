"""Scalable, skew-tolerant operators for counting, ranking, joining and sampling."""
