"""The ten standard business reports. `source` is a warehouse directory, an extract directory or a `Star` instance."""
