"""Random forests over encoded features.

Every forest is trained on `examples`: a seeded, stratified sample of at most `max_rows` training rows.
This bounds training cost and model size, so scoring never needs a shuffle. Feature statistics,
validation and scoring use every row.

The implementation is selected by the settings, never by the data.

- `shallow` wraps MLlib's forest, for models with no prescribed size. It scores inside the JVM.
- `deep` adds what MLlib lacks: unlimited depth and a minimum node size for splitting. Spark bins the
  examples, samples their bootstrap counts and distributes them to tasks that each grow a few `trees`.

Results from both are independent of storage layout, core count and task retries.
"""
