"""Model training and inference on Spark for the retail and weather feeds."""
