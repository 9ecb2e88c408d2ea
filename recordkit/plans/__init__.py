"""Jobs and queries over the landing tables, one module per kind of data.

* ``corpus``: word counts, bigrams, inverted index, anagrams, file statistics,
  sketches and the files table of the prose corpus.
* ``measures``: ``key number`` lines: maxima, means, summaries, top clicks.
* ``pairs``: integer pairs: total sort with rank, grouped secondary sort.
* ``salary``: salary envelopes per experience level and company.
* ``weather``: fixed-width station readings: means, extremes, quantiles,
  coverage, landing lag, trends.
* ``stations``: joins of the station directory with readings.
* ``people``: accounts, exam scores and search indexes.
* ``mail``: e-mail addresses per provider under two provider rules.
* ``citations``: citation inversion and graph metrics.
* ``landing``: removal of re-delivered copies.
* ``learning``: name classifier, temperature forecast, document clustering.
"""
