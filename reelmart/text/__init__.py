"""Review text analysis: the keyword rule, vocabulary and phrases."""
