"""End-to-end batch jobs, composed of operators and stores."""
