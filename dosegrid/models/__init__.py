"""Drug response models. All of them train on rows pre-aggregated into weighted cells."""
