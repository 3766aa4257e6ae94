"""Read-only reports on accidents, messages, predictions and models, implemented as DataFrame transformations."""
