"""DataFrame-to-DataFrame jobs: cleansing, identity, history, documents,
quality checks, sketches and matching."""
