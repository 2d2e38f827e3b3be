"""DataFrame -> DataFrame operators: model layers, questions, quality, analytics, graphs, models."""
