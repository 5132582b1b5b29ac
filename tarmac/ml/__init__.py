"""Flight delay models: feature preparation, training, evaluation, calibration and scoring."""
