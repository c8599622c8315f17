"""Table-level operations on accident data.

``ingest`` turns raw lines into the typed accident table; ``reports`` holds
the eight reports, their reject reasons and combined views; ``compat``
reproduces the historical jobs exactly; ``quality``, ``records``,
``clusters``, ``terms`` and ``sketches`` inspect the data; ``cells`` turns
reports into keyed-store cells and publishes them.
"""
