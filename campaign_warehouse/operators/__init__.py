"""DataFrame-to-DataFrame building blocks of the loader and its reports."""
