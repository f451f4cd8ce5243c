"""End-to-end pipelines that chain operators, models and storage from input to output folder."""
