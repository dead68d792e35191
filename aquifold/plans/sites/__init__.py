"""The register of monitoring sites and the territories that contain them."""
