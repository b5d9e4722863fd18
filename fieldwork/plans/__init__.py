"""The jobs. Each public function takes ``(spark, data_dir)`` (the folder with
the input tables) plus keyword parameters and returns a DataFrame."""
