"""End-to-end jobs that read an input directory and write results. A rerun overwrites the previous output."""
