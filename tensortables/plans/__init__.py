"""End-to-end jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the pipeline's Parquet tables
(``image_files``, ``train_tensors``, ``model_weights``, ``checkpoints``,
``epoch_log``, ``generated_samples``, ``artists``), reads what it needs and
composes operators. Jobs that write files put them in a fresh folder under the
session's checkpoint directory.
"""
