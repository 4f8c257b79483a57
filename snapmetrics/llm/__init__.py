"""Operators that prepare text for language-model training, and the jobs that apply them to stored tables."""
