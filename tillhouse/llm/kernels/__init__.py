"""Array kernels that run inside a task on a single batch of rows. The calling operator bounds the batch size."""
