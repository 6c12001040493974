"""General table operators: data-quality profiles and checks, approximate sketches."""
