"""DataFrame operators: cleaning, conversion, quality checks, reports,
sketches, identity resolution and learned scores."""
