"""Machine learning models. Each trains only on data before a cutoff date, holding out later data for evaluation."""
