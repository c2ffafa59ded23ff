"""Models that predict link scores, industries and page names. All predictions are out-of-sample and reproducible."""
