"""DataFrame transforms shared by the queries: words, cross-line units, markers, rankings."""
