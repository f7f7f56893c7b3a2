"""DataFrame-to-DataFrame transformations of the inputs, labels, matrices and samples."""
