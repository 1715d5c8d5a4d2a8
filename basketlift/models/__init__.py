"""Per-arm response models and the uplift score computed as the difference of their predictions."""
