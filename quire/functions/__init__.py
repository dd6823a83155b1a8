"""Column expressions: the text rules (words, sentences, markers) and corpus globs."""
