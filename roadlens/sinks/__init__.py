"""Result tables in Parquet folders or relational databases."""
