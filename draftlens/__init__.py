"""draftlens: draft-value analytics as Spark jobs.

The package turns raw draft boards, season fantasy sheets, weekly player
statistics, depth charts, snap counts, college statistics and tracking
metrics into linked, ranked and labelled tables, fits leak-safe expected
points curves, trains per-position classifiers and serves parameterised
questions over the results.  Every job is a lazy DataFrame plan.

Layout:

* ``functions``  -- Column -> Column helpers (name cleaning, numeric coercion).
* ``sources``    -- declared table schemas, raw CSV-line parsing, writers.
* ``operators``  -- reusable DataFrame -> DataFrame operators (ranking,
  best-row selection, curves, quantiles, reshaping, evaluation).
* ``plans``      -- the jobs of the pipeline, one function per table produced.
* ``streaming``  -- Structured Streaming versions of the weekly-stat jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
