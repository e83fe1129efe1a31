"""Load the shared fixtures as a plugin so that each test run uses a single Spark session."""


def pytest_configure(config):
    config.pluginmanager.import_plugin("tests.fixtures")
