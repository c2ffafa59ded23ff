"""End-to-end batch jobs that process their inputs and write the results to an output location."""
