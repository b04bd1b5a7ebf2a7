"""Models trained on pitch data: ratings, predictions, style clustering and entity resolution."""
