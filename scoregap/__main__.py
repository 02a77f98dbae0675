from scoregap.cli import main

main()
