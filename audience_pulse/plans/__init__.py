"""Jobs over a folder of tables: read, run the operators, write where the job writes."""
